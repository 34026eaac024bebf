"""Business questions as SQL text over the stored tables, answered as ordered cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.keyed import materialize, number_sorted
from ..sources.warehouse import Warehouse
from ..tables import SUM_MONEY
from .history import create_views
from .sql import sql_text

# Revenue, discounts, regions, years, best sellers, orders, losses, and orders placed or shipped in 2016.
DEFAULT_QUESTIONS = {
    "Q1": "total_revenue", "Q2": "discount_by_category", "Q3": "sales_by_region", "Q4": "sales_by_year",
    "Q5": "top_products", "Q6": "order_count", "Q7": "loss_making_subcategories", "Q8": "placed_vs_shipped"}


def default_questions() -> dict[str, str]:
    """The eight standing questions by label, as SQL text."""
    return {label: sql_text(name) for label, name in DEFAULT_QUESTIONS.items()}


def answer_cells(answer: DataFrame, question: str) -> DataFrame:
    """One row per cell of an answer, its rows numbered in the answer's own order.

    Numbers go to ``number_value``, everything else as text to ``text_value``. Cells of
    columns with the same name are told apart only by their values.
    """
    def cell(name: str, kind: T.DataType, value: Column) -> Column:
        number = isinstance(kind, T.NumericType)
        return F.struct(F.lit(name).alias("column_name"),
                        (F.lit(None) if number else value).cast("string").alias("text_value"),
                        (value.try_cast(SUM_MONEY) if number else F.lit(None).cast(SUM_MONEY)).alias("number_value"))

    fields = answer.schema.fields
    plain = materialize(answer.toDF(*[f"c{n}" for n in range(len(fields))]))
    cells = F.array(*[cell(f.name, f.dataType, F.col(f"c{n}")) for n, f in enumerate(fields)])
    return number_sorted(plain, "row_no").select(
        F.lit(question).alias("question"), F.col("row_no").cast("int").alias("row_no"), F.explode(cells).alias("cell")
    ).select("question", "row_no", "cell.*")


def answer_questions(wh: Warehouse, questions: dict[str, str] | None = None) -> DataFrame:
    """Run SQL texts over the current tables, named as they are stored; see ``answer_cells``."""
    create_views(wh)
    texts = default_questions() if questions is None else questions
    answers = [answer_cells(wh.spark.sql(text), label) for label, text in texts.items()]
    empty = wh.spark.createDataFrame([], "question string, row_no int, column_name string, text_value string, "
                                         f"number_value {SUM_MONEY.simpleString()}")
    return reduce(DataFrame.unionByName, answers, empty)
