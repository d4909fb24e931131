"""Default candidate models for each experiment."""

from escale.learning.classifiers import LogisticLearner, MajorityBaseline
from escale.learning.extra_trees import ExtraTrees
from escale.learning.forests import RandomForest

REGULARISED_FOREST = RandomForest(
    120, max_depth=2, min_samples_leaf=30, min_samples_split=60
)
TUNED_FOREST = RandomForest(300, max_depth=4, min_samples_leaf=10, min_samples_split=30)
EXTRA_TREES = ExtraTrees(120, max_depth=4, min_samples_leaf=10)

PRE_TRIP_CANDIDATES = {
    "Dummy_majority_pre": MajorityBaseline(),
    "LogisticRegression_pre": LogisticLearner(),
    "RandomForest_pre": RandomForest(120, max_depth=8),
}
POST_TRIP_CANDIDATES = {
    "Dummy_majority_3_classes": MajorityBaseline(),
    "LogisticRegression_3_classes": LogisticLearner(),
    "RandomForest_regularise_3_classes": REGULARISED_FOREST,
}
REVIEW_CANDIDATES = {"logistic": LogisticLearner(), "forest": REGULARISED_FOREST}
REVIEW_FINALISTS = {
    "LogisticRegression_post_NLP": LogisticLearner(),
    "RandomForest_regularise_post_NLP": REGULARISED_FOREST,
    "ExtraTrees_post_NLP": EXTRA_TREES,
}
