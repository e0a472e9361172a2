"""sparklab: data-science workloads as Spark DataFrame jobs.

Raw tables and text lines go in; profiles, cleaned tables, grouped statistics,
chart numbers, fitted models, evaluation reports and text features come out.
Every operator is a function from DataFrame to DataFrame (fits return small
parameter tables) and does its row work on the executors.
"""

__version__ = "0.1.0"
