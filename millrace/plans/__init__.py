"""The jobs. Each module holds DataFrame-to-DataFrame logic plus entry points that take a
SparkSession and the folder holding the shop's tables."""
