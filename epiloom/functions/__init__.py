"""Parsing, arithmetic and window expressions shared by the operators."""
