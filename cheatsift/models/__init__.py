"""Training, evaluation and explanation of classifiers over labelled ``features``."""
