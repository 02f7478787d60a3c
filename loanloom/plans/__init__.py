"""Jobs that compose sources and operators. Most take a SparkSession and a directory of raw tables."""
