"""Models that impute missing report data or make suggestions to sellers and members.

Each model is trained on rows before a cut-off date and evaluated on later rows, mirroring
production use. A job writes its model and evaluation metrics to a new directory, `model_dir`.
"""
