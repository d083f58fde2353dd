"""Replay historical data through a streaming job to backfill its tables or test restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flagfall.sources.filesystem import FileSystem
from flagfall.sources.monthly import EXTENSION, write_monthly_files
from flagfall.sources.scratch import new_scratch_path

REPLAY_ROUNDS = 3


def replay(start_query: Callable[..., StreamingQuery], *source_dfs: DataFrame) -> None:
    """Land the sources as monthly files in rounds, running the query to completion after each.

    `start_query` receives one landing glob pattern per source. The query is restarted every round,
    so it must recover from its checkpoint alone.
    """
    spark = source_dfs[0].sparkSession
    folder = new_scratch_path(spark, "replay")
    fs = FileSystem(spark)
    pending_files = {
        f"{folder}/landing-{index}": write_monthly_files(
            df, f"{folder}/held-{index}", "records"
        )
        for index, df in enumerate(source_dfs)
    }
    for round_num in range(REPLAY_ROUNDS):
        for landing_dir, paths in pending_files.items():
            for path in paths[
                round_num
                * len(paths)
                // REPLAY_ROUNDS : (round_num + 1)
                * len(paths)
                // REPLAY_ROUNDS
            ]:
                fs.move(path, f"{landing_dir}/{path.rpartition('/')[2]}")
        start_query(
            *(f"{landing_dir}/*{EXTENSION}" for landing_dir in pending_files)
        ).awaitTermination()
