"""Impact ratings from a stream of downloaded files."""

from pyspark.sql import DataFrame

from fadeaway.config import KEYS
from fadeaway.plans.downloads import ImpactStore, load_lines, get_latest_lines
from fadeaway.plans.inputs import Inputs
from fadeaway.sources.downloads import IMPACT_FILES, filter_files
from fadeaway.streaming.runner import LiveTable, start


def impact_ratings(
    lines: DataFrame, inputs: Inputs, folder: str, trigger_interval: str | None = None
) -> LiveTable:
    """Start a stream that upserts the latest download per player and season over the exported impact ratings.

    All lines of a file must arrive in the same batch, because they are parsed using its header. Each batch's
    rejected lines are written under ``<folder>/rejected``.
    """
    store = ImpactStore(lines.sparkSession, f"{folder}/table")
    store.start_with(inputs)

    def process_batch(batch_df, batch_id):
        valid_lines = load_lines(
            batch_df, IMPACT_FILES, f"{folder}/rejected/batch-{batch_id}"
        )
        store.merge(get_latest_lines(valid_lines, KEYS))

    impact_lines = filter_files(lines, IMPACT_FILES, inputs.rules.min_file_number)
    return LiveTable(
        start(impact_lines, process_batch, folder, trigger_interval), store.read
    )
