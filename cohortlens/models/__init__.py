"""Supervised models and segmentation."""
