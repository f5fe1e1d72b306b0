"""General-purpose DataFrame operators that Spark lacks, all designed to tolerate key skew."""
