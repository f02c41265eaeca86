"""The planned write steps that make up a load."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from millrace.loads.log import CREATE, LoadStep
from millrace.operators.merge import MergeEffect
from millrace.operators.ordering import POSITION_COLUMN, Batch
from millrace.plans.entities import APPEND, MERGE, OVERWRITE


@dataclass(frozen=True)
class Step(LoadStep):
    """A planned write with its row counts, optional ``batch`` of staged rows and optional merge ``effect``."""

    batch: Batch | None = None
    effect: MergeEffect | None = None

    def part_of(self, staged_df: DataFrame) -> DataFrame:
        """Filter to this step's rows. Staged files are sorted by position, so the scan skips other batches."""
        if self.batch is None:
            return staged_df
        return staged_df.filter(
            f"{POSITION_COLUMN} BETWEEN {self.batch.first} AND {self.batch.last}"
        ).drop(POSITION_COLUMN)

    def to_journal(self) -> dict:
        """Serialize the step to a dict for the journal."""
        return asdict(self)

    @classmethod
    def from_journal(cls, entry: dict) -> "Step":
        """Deserialize a step from the output of ``to_journal``."""
        batch, effect = entry["batch"], entry["effect"]
        return cls(
            **{
                **entry,
                "batch": batch and Batch(**batch),
                "effect": effect and MergeEffect(**effect),
            }
        )


def get_step_write_mode(
    load_mode: str, is_first_step: bool, target_existed: bool
) -> str:
    """Return a step's write mode. Overwrites append after the first step; merges into a new target use CREATE throughout."""
    if load_mode == OVERWRITE and not is_first_step:
        return APPEND
    return CREATE if load_mode == MERGE and not target_existed else load_mode
