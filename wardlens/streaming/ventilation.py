"""Build ventilation episodes from the stream of therapy events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.flags import flag
from wardlens.plans.cohort.rules import VENTILATION_HOURS
from wardlens.plans.concepts.therapy import therapy_episodes, filter_valid_records
from wardlens.sources.scratch import pin
from wardlens.sources.store import DELETED, Commit, Store, hash_partition_expr
from wardlens.streaming.feeds import maintain

EPISODE_TABLE = "ventilation_episodes"
EPISODE_KEY = ["icustay_id", "starttime"]


def track_ventilation_episodes(
    therapyevents: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each stay's ventilation episodes, flagging those that meet the study's minimum duration.

    The stored episodes are the only state, since each one summarises the records merged into it.
    """

    def upsert_batch(batch_df: DataFrame, commit: Commit) -> None:
        if not store.exists(EPISODE_TABLE):
            commit.merge(
                EPISODE_TABLE,
                _build_episodes(batch_df),
                EPISODE_KEY,
                hash_partition_expr("icustay_id"),
            )
            return
        affected_stays = batch_df.select("icustay_id").distinct()
        stored_episodes = pin(
            store.read(EPISODE_TABLE, near=batch_df).join(
                affected_stays, "icustay_id", "left_semi"
            )
        )
        episode_records = stored_episodes.selectExpr(
            *EPISODE_KEY, "endtime", "'ventilation' AS therapy"
        )
        merged_episodes = _build_episodes(
            batch_df.unionByName(episode_records, allowMissingColumns=True)
        )
        changes = merged_episodes.join(
            stored_episodes.selectExpr(*EPISODE_KEY, "endtime AS known_end"),
            EPISODE_KEY,
            "full",
        )
        changes = changes.filter("NOT endtime <=> known_end").drop("known_end")
        commit.merge(
            EPISODE_TABLE, changes.withColumn(DELETED, F.isnull("endtime")), EPISODE_KEY
        )

    return maintain(
        filter_valid_records(therapyevents).filter("therapy = 'ventilation'"),
        store,
        EPISODE_TABLE,
        upsert_batch,
        every,
    )


def _build_episodes(records: DataFrame) -> DataFrame:
    meets_min_duration = flag(f"duration_hours >= {VENTILATION_HOURS}").alias(
        "reached_24h"
    )
    return therapy_episodes(records).select(
        *EPISODE_KEY, "endtime", "duration_hours", meets_min_duration
    )
