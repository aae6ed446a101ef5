"""Tombstones for erased users, which prevent later jobs from storing those users again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import are_few, checkpointed
from daybook.sources.inputs import Inputs
from daybook.sources.schemas import USER_KEY
from daybook.sources.stored import StoredTable

# Metadata keys of a stored table: the last erasure batch applied to it, and the last commit that
# rewrote it to purge erased users. Only folders up to that commit can still contain their rows.
ERASED_BATCH = "erased_batch"
CLEANED_IN = "cleaned_in"
_CLEANED_BATCH_KEY = "cleaned_batch"


def find_closed_users(previous_accounts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the distinct keys of users who had an account but no longer have one."""
    return previous_accounts.select(*USER_KEY).subtract(accounts.select(*USER_KEY))


class ErasedUsers:
    """The keys of users erased from the tables under ``output``, stored in numbered batches.

    A key is excluded permanently, even if a new account reuses it.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.path = f"{output}/erased_users"
        self._table = StoredTable(spark, self.path)
        self._keys_up_to: dict[int, DataFrame] = {}

    def last_batch(self) -> int:
        return self._table.last_number()

    def add(self, users: DataFrame) -> None:
        """Append any users not yet recorded as a new batch. ``users`` must be deduplicated."""
        if not (new_users := checkpointed(self.refuse(users))).isEmpty():
            self._table.patch(
                new_users.withColumn("batch", F.lit(self.last_batch() + 1))
            )

    def since(self, batch: int) -> DataFrame:
        """Return the user keys of all batches after ``batch``. At least one must exist."""
        return self._table.read().filter(F.col("batch") > batch).select(*USER_KEY)

    def refuse(self, df: DataFrame) -> DataFrame:
        """Remove erased users' rows with an anti join. Rows with a null in the key are kept."""
        if not (batch := self.last_batch()):
            return df
        if batch not in self._keys_up_to:
            keys = self.since(0)
            self._keys_up_to[batch] = (
                F.broadcast(keys) if are_few(keys) else keys.hint("merge")
            )
        return df.join(self._keys_up_to[batch], list(USER_KEY), "left_anti").select(
            df.columns
        )

    def cleaning_notes(self, table: StoredTable) -> dict:
        """Return commit metadata for purging these users from ``table``; empty if already purged."""
        if table.notes().get(_CLEANED_BATCH_KEY, 0) == self.last_batch():
            return {}
        return {
            _CLEANED_BATCH_KEY: self.last_batch(),
            CLEANED_IN: table.last_number() + 1,
        }

    def left_out_of(self, inputs: Inputs) -> Inputs:
        """Return the inputs with erased users filtered out of the version log."""
        if not self.last_batch():
            return inputs
        return inputs.replacing(profile_versions=self.refuse(inputs.log))
