"""Land search pages into the raw table as they arrive, in any order.

Pages are parsed on the JVM side (the report texts are taken out of the body as
a list); a stateful step per term then applies them in page order with the
fetcher's stop rules and cap. Pages that arrive before the page they follow
wait in the term's state until it comes. A page index at or beyond the cap can
never be read, so it is dropped before the state and each term's state stays
bounded by ``cap`` pages.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aeflow.schemas import PAGE_BODY_SCHEMA
from aeflow.sources.pages import DEFAULT_CAP, DEFAULT_PAGE_SIZE
from aeflow.streaming.raw_streams import FILES_PER_TRIGGER, exact_glob, run_available

PAGES_STREAM_SCHEMA = "term string, skip int, page_limit int, status int, fetched_at timestamp_ntz, body string"
OUTPUT_SCHEMA = "term string, position int, record_json string"
STATE_SCHEMA = "next_idx long, kept long, done boolean, waiting string"


def pages_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    reader = spark.readStream.schema(PAGES_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(exact_glob(path))


def _apply_pages(cap: int):
    def apply(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (term,) = key
        if state.exists:
            next_idx, kept, done, waiting_text = state.get
            waiting = {int(k): v for k, v in json.loads(waiting_text).items()}
        else:
            next_idx, kept, done, waiting = 0, 0, False, {}
        for batch in batches:
            if done:
                continue
            for row in batch.itertuples(index=False):
                idx = int(row.idx)
                if idx < next_idx:
                    continue
                fetched = row.fetched_at.isoformat()
                if idx in waiting and waiting[idx][0] >= fetched:
                    continue
                results = None if row.results is None else [str(x) for x in row.results]
                waiting[idx] = [fetched, int(row.status), results]
        terms, positions, texts = [], [], []
        while not done and next_idx in waiting:
            _, status, results = waiting.pop(next_idx)
            if status not in (200, 404):
                raise RuntimeError(f"unexpected HTTP status {status} on a page of term {term!r}")
            if status != 200 or not results:
                done = True
                break
            take = results[: cap - kept]
            terms.extend([term] * len(take))
            positions.extend(range(kept, kept + len(take)))
            texts.extend(take)
            kept += len(take)
            next_idx += 1
            if kept >= cap:
                done = True
        state.update((next_idx, kept, done, json.dumps({} if done else waiting)))
        yield pd.DataFrame({"term": terms, "position": pd.Series(positions, dtype="int32"), "record_json": texts})

    return apply


def land_pages(
    stream: DataFrame, sink: str, checkpoint: str, cap: int = DEFAULT_CAP, page_size: int = DEFAULT_PAGE_SIZE
) -> None:
    """Append the kept reports of arriving pages to the raw table at ``sink``."""
    results = F.when(F.col("status") == 200, F.from_json("body", PAGE_BODY_SCHEMA)["results"])
    idx = (F.col("skip") / F.lit(page_size)).cast("long")
    pages = stream.where((F.col("skip") >= 0) & (F.col("skip") % F.lit(page_size) == 0)).select(
        "term", idx.alias("idx"), "status", "fetched_at", results.alias("results")
    ).where(F.col("idx") < F.lit(cap))
    landed = pages.groupBy("term").applyInPandasWithState(
        _apply_pages(cap), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    rows = landed.select("term", "position", "record_json", F.localtimestamp().alias("loaded_at"))
    run_available(
        rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    )
