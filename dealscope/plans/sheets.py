"""The two offering sheets as read from workbook files.

The terms workbook has its header on the first row; the execution workbook
carries a title row above its header. Values are converted to the declared
sheet schemas, so the deal master reads workbook rows exactly as it reads the
stored sheet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.plans.deals import build_deals
from dealscope.sources.tables import OFFERING_EXECUTIONS, OFFERING_TERMS
from dealscope.sources.workbooks import read_workbooks

TERMS_HEADER_ROW = 0
EXECUTIONS_HEADER_ROW = 1


def read_offering_sheets(
    spark: SparkSession, terms_path: str, executions_path: str,
    terms_header_row: int = TERMS_HEADER_ROW, executions_header_row: int = EXECUTIONS_HEADER_ROW,
) -> tuple[DataFrame, DataFrame]:
    """(terms, executions) sheets read from the workbooks under the two paths."""
    terms = read_workbooks(spark, terms_path, OFFERING_TERMS, terms_header_row)
    executions = read_workbooks(spark, executions_path, OFFERING_EXECUTIONS, executions_header_row)
    return terms, executions


def scan_offering_workbooks(spark: SparkSession, terms_path: str, executions_path: str) -> DataFrame:
    """Both sheets in one frame: a ``sheet`` column, the union of their columns, and the source file."""
    terms, executions = read_offering_sheets(spark, terms_path, executions_path)
    t = terms.withColumn("sheet", F.lit("terms"))
    e = executions.withColumn("sheet", F.lit("executions"))
    return t.unionByName(e, allowMissingColumns=True)


def deals_from_workbooks(spark: SparkSession, terms_path: str, executions_path: str) -> DataFrame:
    """The deal master built straight from workbook files."""
    terms, executions = read_offering_sheets(spark, terms_path, executions_path)
    return build_deals(terms.drop("source_file"), executions.drop("source_file"))
