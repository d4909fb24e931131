"""Machine learning: preprocessing, classification, hyperparameter search and clustering."""
