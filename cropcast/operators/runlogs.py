"""Results summaries in the forecasting jobs' run logs.

A summary opens with a marker line; its result lines follow, each
'<time> - INFO - NAME | R²: x | RMSE: y sc/ha', until the first line that
lacks 'INFO' or '|'. Logs are tables of (log_id, line_no, line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import DOMAIN
from cropcast.operators.windows import running_max_chunked


def _number(text):
    t = F.trim(text)
    return F.when(F.lower(t) == "nan", F.lit(float("nan"))).otherwise(t.try_cast("double"))


def summary_lines(logs: DataFrame, marker: str = DOMAIN.summary_marker) -> DataFrame:
    """Result-line candidates with the line number of the header they follow.

    A line belongs to a summary when it holds both 'INFO' and '|' and no line
    between its header and itself breaks the run. Header and break positions
    are running maxima per log, computed chunk-wise so a long log is split.
    """
    line = F.col("line")
    is_header = line.contains(marker)
    is_break = is_header | ~line.contains("INFO") | ~line.contains("|")
    marked = logs.select("log_id", "line_no", "line",
                         is_header.alias("_is_header"), is_break.alias("_is_break"))
    marked = running_max_chunked(marked, "log_id", "line_no", {
        "_header": F.when(F.col("_is_header"), F.col("line_no")),
        "_last_break": F.when(F.col("_is_break"), F.col("line_no")),
    })
    headers = marked.where("_is_header")
    block_no = Window.partitionBy("log_id").orderBy("line_no")
    numbered = headers.select("log_id", F.col("line_no").alias("_header"),
                              F.row_number().over(block_no).alias("block_no"))
    body = marked.where(~F.col("_is_break") & (F.col("_last_break") == F.col("_header")))
    return body.join(numbered, ["log_id", "_header"]).select(
        "log_id", "block_no", "line_no", "line", F.col("_header").alias("header_line"))


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Parse 'NAME | R²: x | RMSE: y sc/ha' lines; malformed ones are dropped."""
    parts = F.split(F.col("line"), r"\|", -1)
    p1, p2, p3 = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    model = F.regexp_extract(F.substr(p1, F.locate("INFO -", p1) + 6), r"^\s*(\S+)", 1)
    has_info = F.locate("INFO -", p1) > 0
    r2_text = F.split(p2, ":", -1)
    r2 = F.when(F.size(r2_text) >= 2, _number(r2_text.getItem(1)))
    rmse_after = F.substr(p3, F.locate(":", p3) + 1)
    rmse_text = F.substring_index(rmse_after, "sc/ha", 1)
    rmse = F.when(F.locate(":", p3) > 0, _number(rmse_text))
    parsed = lines.withColumns({
        "_n": F.size(parts), "model": model, "r2": r2, "rmse": rmse, "_info": has_info})
    return parsed.where((F.col("_n") == 3) & F.col("_info") & (F.col("model") != "")
                        & F.col("r2").isNotNull() & F.col("rmse").isNotNull())


def results_by_block(logs: DataFrame, marker: str = DOMAIN.summary_marker) -> DataFrame:
    """(log_id, block_no, model, r2, rmse): a repeated model keeps its last line."""
    parsed = parse_result_lines(summary_lines(logs, marker))
    last = parsed.groupBy("log_id", "block_no", "model").agg(
        F.max_by(F.struct("r2", "rmse"), "line_no").alias("_v"))
    return last.select("log_id", "block_no", "model", "_v.r2", "_v.rmse")


def latest_results(logs: DataFrame, marker: str = DOMAIN.summary_marker) -> DataFrame:
    """Results of each log's last summary; an empty last summary gives no rows."""
    blocks = results_by_block(logs, marker)
    headers = (logs.where(F.col("line").contains(marker))
               .groupBy("log_id").agg(F.count(F.lit(1)).cast("int").alias("_last")))
    return (blocks.join(headers, "log_id").where(F.col("block_no") == F.col("_last"))
            .select("log_id", "model", "r2", "rmse"))


def result_history(logs: DataFrame, marker: str = DOMAIN.summary_marker) -> DataFrame:
    blocks = results_by_block(logs, marker)
    headers = (logs.where(F.col("line").contains(marker))
               .groupBy("log_id").agg(F.count(F.lit(1)).cast("int").alias("_last")))
    return (blocks.join(headers, "log_id")
            .select("log_id", "block_no", "model", "r2", "rmse",
                    (F.col("block_no") == F.col("_last")).alias("is_latest")))
