"""Machine learning jobs that train and apply models with Spark ML and DataFrames.

Models are trained on chats before a cutoff and evaluated on chats from the cutoff onward, mirroring
production use. Each job returns its predictions together with the evaluation results.
"""
