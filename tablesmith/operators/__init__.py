"""Table operators: DataFrame-to-DataFrame steps that compose with ``df.transform``."""
