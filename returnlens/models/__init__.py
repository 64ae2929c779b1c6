"""Return-risk classifiers on Spark ML: training data, fitting, tuning, saving and scoring."""
