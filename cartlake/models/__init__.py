"""Models trained on historical orders and evaluated on later ones."""
