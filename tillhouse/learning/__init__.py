"""Machine learning models trained on sales and reviews. Each job takes a SparkSession and a data folder."""
