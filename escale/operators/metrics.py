"""Classification metrics.

Rows are reduced to confusion counts by partial aggregation, and every metric is an expression over
those counts. A confusion matrix is a flat array, ordered by actual and then by predicted class.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from escale.functions.literals import array, literal, record
from escale.functions.numbers import ratio_or_zero
from escale.operators.frames import aggregate, with_columns
from escale.operators.ordering import Ordered
from escale.schema import CLASS_NAMES, CLASSES


def _total(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms) or '0'})"


@dataclass(frozen=True)
class ConfusionExpressions:
    """SQL expressions that build and query the `confusion` column for `n_classes` classes."""

    n_classes: int = len(CLASS_NAMES)

    @property
    def classes(self) -> range:
        return range(self.n_classes)

    def counted(self, actual: str = "classe", predicted: str = "classe_predite") -> str:
        """Return the aggregate expression that computes a group's confusion matrix."""
        pairs = product(self.classes, self.classes)
        return array(
            f"count_if({actual} = {a} AND {predicted} = {p})" for a, p in pairs
        )

    def cell(self, actual: int, predicted: int) -> str:
        """Return the row count for the given actual and predicted classes."""
        return f"confusion[{actual * self.n_classes + predicted}]"

    def support(self, k: int) -> str:
        """Return the number of rows whose actual class is k."""
        return _total(self.cell(k, predicted) for predicted in self.classes)

    def predicted(self, k: int) -> str:
        """Return the number of rows predicted as class k."""
        return _total(self.cell(actual, k) for actual in self.classes)

    def size(self) -> str:
        """Return the total row count."""
        return _total(map(self.support, self.classes))

    def precision(self, k: int) -> str:
        """Return the precision of class k: TP / (TP + FP)."""
        return ratio_or_zero(self.cell(k, k), self.predicted(k))

    def recall(self, k: int) -> str:
        """Return the recall of class k: TP / (TP + FN)."""
        return ratio_or_zero(self.cell(k, k), self.support(k))

    def f1(self, k: int) -> str:
        """Return the F1 score of class k, the harmonic mean of its precision and recall."""
        return ratio_or_zero(
            f"2 * {self.cell(k, k)}", f"{self.support(k)} + {self.predicted(k)}"
        )

    def metrics(self) -> dict[str, str]:
        """Return expressions for accuracy, balanced accuracy and macro F1.

        Balanced accuracy averages recall over the classes present in the labels. Macro F1 averages
        over the classes present in either the labels or the predictions.
        """
        n_actual = _total(f"int({self.support(k)} > 0)" for k in self.classes)
        n_seen = _total(
            f"int({self.support(k)} + {self.predicted(k)} > 0)" for k in self.classes
        )
        return {
            "accuracy": ratio_or_zero(
                _total(self.cell(k, k) for k in self.classes), self.size()
            ),
            "balanced_accuracy": ratio_or_zero(
                _total(map(self.recall, self.classes)), n_actual
            ),
            "macro_f1": ratio_or_zero(_total(map(self.f1, self.classes)), n_seen),
        }

    def macro_f1_over(self, classes: Sequence[int]) -> str:
        """Return macro F1 over fixed classes, so groups with different classes are comparable."""
        return ratio_or_zero(_total(map(self.f1, classes)), str(len(classes)))


THREE_CLASS_CONFUSION = ConfusionExpressions()


def confusion_matrix(confusion_df: DataFrame) -> DataFrame:
    """Reshape confusion counts to one row per actual class and one column per predicted class."""
    matrix_rows = array(
        record(
            classe=str(actual),
            libelle=literal(name),
            **{f"predit_{k}": THREE_CLASS_CONFUSION.cell(actual, k) for k in CLASSES},
        )
        for actual, name in enumerate(CLASS_NAMES)
    )
    return confusion_df.selectExpr(f"inline({matrix_rows})")


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Report per-class precision, recall and F1, then accuracy and macro and weighted averages."""
    measures = {
        "precision_value": THREE_CLASS_CONFUSION.precision,
        "recall_value": THREE_CLASS_CONFUSION.recall,
        "f1_value": THREE_CLASS_CONFUSION.f1,
    }
    per_class_df = with_columns(
        confusion_df,
        **{name: array(map(measure, CLASSES)) for name, measure in measures.items()},
        supports=array(map(THREE_CLASS_CONFUSION.support, CLASSES)),
        n_rows=THREE_CLASS_CONFUSION.size(),
        accuracy=THREE_CLASS_CONFUSION.metrics()["accuracy"],
    )

    def build_row(name: str, template: str, support: str = "n_rows") -> str:
        values = {measure: template.format(measure=measure) for measure in measures}
        return record(libelle=literal(name), **values, support=support)

    unweighted_sum = _total(f"{{measure}}[{k}]" for k in CLASSES)
    weighted_sum = _total(f"{{measure}}[{k}] * supports[{k}]" for k in CLASSES)
    report_rows = [
        *(
            build_row(name, f"{{measure}}[{k}]", f"supports[{k}]")
            for k, name in enumerate(CLASS_NAMES)
        ),
        build_row("accuracy", "accuracy"),
        build_row("macro avg", f"{unweighted_sum} / {len(CLASSES)}"),
        build_row("weighted avg", ratio_or_zero(weighted_sum, "n_rows")),
    ]
    return per_class_df.selectExpr(f"inline({array(report_rows)})")


def _cumulative_counts_by_score(samples_df: DataFrame) -> DataFrame:
    """Count positives and negatives per `classe` and `score`.

    Running totals are computed within each class in descending score order.
    """
    counts_df = aggregate(
        samples_df,
        ["classe", "score"],
        positives="count_if(positive)",
        negatives="count_if(NOT positive)",
    )
    ordered = Ordered(counts_df, [desc("score")], within=["classe"])
    return ordered.with_running_totals("positives", "negatives")


def one_vs_rest(df: DataFrame, scores: Sequence[str]) -> DataFrame:
    """Explode rows into one-vs-rest samples (`classe`, `score`, `positive`); drop null scores."""
    samples_df = df.selectExpr(
        "classe AS actual", f"posexplode({array(scores)}) AS (classe, score)"
    )
    return samples_df.filter("score IS NOT NULL").selectExpr(
        "classe", "score", "actual = classe AS positive"
    )


def roc_points(samples_df: DataFrame) -> DataFrame:
    """Compute the ROC curve of each class, with one point per distinct score."""
    return _cumulative_counts_by_score(samples_df).selectExpr(
        "classe",
        "score AS threshold",
        "positives_before + positives AS true_positives",
        "negatives_before + negatives AS false_positives",
        "try_divide(positives_before + positives, positives_total) AS tpr",
        "try_divide(negatives_before + negatives, negatives_total) AS fpr",
    )


def roc_auc(samples_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of each class, plus the macro and weighted averages.

    To avoid a pairwise join, each negative contributes the number of higher-scoring positives plus
    half the number of tied positives.
    """
    auc_df = aggregate(
        _cumulative_counts_by_score(samples_df),
        ["classe"],
        area="try_divide(sum(negatives * (positives_before + positives / 2)), "
        "double(sum(positives)) * sum(negatives))",
        support="sum(positives)",
    )

    def build_row(name: str, value: str, support: str = "sum(support)") -> str:
        return record(
            metrique=f"'roc_auc_{name}'",
            valeur=value,
            support=f"coalesce({support}, 0)",
        )

    report_rows = [
        *(
            build_row(
                name,
                f"max(if(classe = {k}, area, NULL))",
                f"sum(if(classe = {k}, support, 0))",
            )
            for k, name in enumerate(CLASS_NAMES)
        ),
        build_row("ovr_macro", "avg(area)"),
        build_row(
            "ovr_weighted",
            "try_divide(sum(area * support), sum(if(area IS NULL, 0, support)))",
        ),
    ]
    return aggregate(auc_df, lines=array(report_rows)).selectExpr("inline(lines)")
