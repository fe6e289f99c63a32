"""Column expressions shared by the operators."""

from episcope.functions.columns import *
