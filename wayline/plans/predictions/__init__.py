"""Models trained on historical trips and users to score later ones."""
