"""Transformations between data lake layers. They do no I/O, so batch and streaming jobs can share them."""
