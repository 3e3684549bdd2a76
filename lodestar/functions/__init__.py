"""Scalar column expressions shared by the operators."""

from lodestar.functions.geometry import (
    euclidean_distance,
    euclidean_distance_fixed,
    planar_distance,
)
from lodestar.functions.text import tokenize, word_length

__all__ = [
    "euclidean_distance",
    "euclidean_distance_fixed",
    "planar_distance",
    "tokenize",
    "word_length",
]
