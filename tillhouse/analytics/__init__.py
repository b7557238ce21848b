"""Business reports. Each report is a function that takes a SparkSession and a source folder.

The folder contains a change feed or a warehouse. Reports that read historical row versions require a change feed.
"""
