"""SQL access to the column functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gamelens.functions.text import expand_contractions_sql

SQL_FUNCTION_NAME = "expandContractions"


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``expandContractions(text STRING) RETURNS STRING`` for the session.

    It is a SQL function whose body is a native expression, so queries that
    call it keep whole-stage code generation and start no Python worker.
    """
    body = expand_contractions_sql("text")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {SQL_FUNCTION_NAME}(text STRING) "
              f"RETURNS STRING RETURN {body}")
