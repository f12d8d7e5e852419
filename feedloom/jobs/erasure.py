"""Process user data erasure requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedloom.jobs.applications import ApplicationTable
from feedloom.jobs.history import InteractionHistory
from feedloom.streaming.visitors import RecentPosts

_COLUMNS = (
    "store",
    "id",
    "uuid",
    "user_id",
    "post_id",
    "label",
    "event_time",
    "copies",
    "rank",
)


@dataclass(frozen=True)
class UserStores:
    """The tables that store user activity."""

    history: InteractionHistory
    applications: ApplicationTable
    recent_posts: RecentPosts

    def erase(self, requests: DataFrame) -> list[str]:
        """Delete all rows for each requested ``user_id`` and exclude those users from future loads.

        Each table records the users, swaps in a version without them, and then removes its older
        versions. The tables stay readable throughout, and rerunning completes an interrupted
        erasure. No other job may write to the tables concurrently.

        Returns the superseded directories written by other runs. No table references them any
        more, but the erasure is complete only once their owner has removed them.
        """
        stores = (self.history, self.applications, self.recent_posts)
        return [path for store in stores for path in store.erase(requests)]

    def read(self) -> DataFrame:
        """Union all three tables into a common schema for auditing stored user data."""
        history = self.history.read().selectExpr(
            "*", "'history' AS store", "click_or_apply AS label"
        )
        applications = self.applications.read().selectExpr(
            "*", "'applications' AS store", "status AS label", "create_at AS event_time"
        )
        recent_posts = self.recent_posts.read().selectExpr(
            "*",
            "'recent_posts' AS store",
            "last_action AS label",
            "last_time AS event_time",
        )
        return (
            history.unionByName(applications, allowMissingColumns=True)
            .unionByName(recent_posts, allowMissingColumns=True)
            .select(*_COLUMNS)
        )
