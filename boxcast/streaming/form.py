"""Every team's current form from a stream of box scores.

Each micro-batch is boiled down to the latest games of every team it mentions
and appended to a table of summaries. Merging summaries keeps, for each game,
the largest value of each statistic and, for each team, its latest games. The
result is the same however rows are ordered, repeated or cut into batches, so
a batch written twice after a failure changes nothing, and the stream needs no
state besides its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxcast.functions.parsing import parse_game_date
from boxcast.operators.ranking import top_n_per_group
from boxcast.sources.stages import artifact
from boxcast.sources.tables import table_path

#: Games of each team that the longest window needs.
REMEMBERED = 10
STATS = ["win", "pts", "plus_minus"]


def latest_games(games: DataFrame) -> DataFrame:
    """Each team's latest games with the largest known value of each statistic, numbered from the newest.

    ``games`` has team, date, gameid, win, pts and plus_minus: box scores,
    earlier results of this function, or both.
    """
    merged = games.groupBy("team", "date", "gameid").agg(*[F.max(c).alias(c) for c in STATS])
    return top_n_per_group(merged, ["team"], [F.desc("date"), F.desc("gameid")], REMEMBERED, "back")


def current_form(summaries: DataFrame) -> DataFrame:
    """One row per team: its latest game and the means over its latest games, that one included."""
    mean = lambda c, n: F.avg(F.when(F.col("back") <= n, F.col(c))).alias(f"{c}_roll_mean_{n}")
    newest = lambda c: F.max(F.when(F.col("back") == 1, F.col(c))).alias(f"last_{c}")
    return latest_games(summaries).groupBy("team").agg(
        newest("gameid"), newest("date"), mean("pts", 5), mean("win", 5), mean("plus_minus", 5), mean("plus_minus", 10)
    )


def start_form_stream(box_scores: DataFrame, summaries: str, checkpoint: str, available_now: bool = False, interval: str = "30 seconds") -> StreamingQuery:
    """Append the latest games in each micro-batch of raw ``box_scores`` to the Parquet table ``summaries``.

    Rows without a valid date don't count. Read the table through
    :func:`current_form`. Started again with the same ``checkpoint``, the stream
    goes on where it stopped.
    """
    games = box_scores.select("team", parse_game_date("date").alias("date"), "gameid", *STATS).filter("date IS NOT NULL")

    def append(batch: DataFrame, number: int) -> None:
        latest_games(batch).drop("back").write.mode("append").parquet(summaries)

    writer = games.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def live_team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's form after all box scores have streamed in."""
    source = table_path(folder, "team_box")
    # As a pattern, since the plain path of a stream must be a folder and the table may be a single file.
    pattern = source[:-1] + f"[{source[-1]}]"

    def build(path: str) -> None:
        stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(pattern)
        start_form_stream(stream, f"{path}/summaries", f"{path}/checkpoint", available_now=True).awaitTermination()

    return current_form(spark.read.parquet(f"{artifact(spark, folder, 'team_form', build)}/summaries"))
