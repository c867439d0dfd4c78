"""Detectors and profiles, each a composition of DataFrame operators."""
