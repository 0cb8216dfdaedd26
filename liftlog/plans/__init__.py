"""Named jobs: each takes a SparkSession and a folder of tables and returns
a DataFrame. They compose the operators and sources into complete reports and
loads."""
