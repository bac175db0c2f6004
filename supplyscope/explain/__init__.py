"""Attributing the delay forest's predictions to its input features."""
