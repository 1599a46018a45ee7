"""DataFrame-to-DataFrame operators, usable in batch and (where Spark allows) streaming plans."""
