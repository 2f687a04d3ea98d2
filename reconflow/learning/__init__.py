"""Models trained on historical orders, each with a training and a prediction step."""
