"""Models trained on the order history, using Spark for both training and inference."""
