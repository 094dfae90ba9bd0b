"""Groups of accounts linked by shared devices, with the number of paying users in each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playmart.folders import materialize
from playmart.operators.components import connected_components
from playmart.operators.skew import prepare_for_skew_join
from playmart.warehouse.history import paying_users


def device_groups(events: DataFrame, users: DataFrame, history: DataFrame) -> DataFrame:
    """Group known listeners into connected components by shared device, each identified by its lowest user ID."""
    usage = (
        events.select("user_id", "device_id")
        .distinct()
        .join(users, "user_id", "left_semi")
    )
    usage = materialize(usage, "device-use")
    # Link each device's users to its lowest user ID to connect them without generating all pairwise edges.
    hubs = usage.groupBy("device_id").agg(F.min("user_id").alias("hub"))
    components = connected_components(
        usage.join(prepare_for_skew_join(hubs), "device_id").select("user_id", "hub")
    )

    members = (
        usage.select("user_id")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .selectExpr("user_id", "coalesce(component, user_id) AS group_id")
    )
    group_sizes = (
        members.join(paying_users(history), "user_id", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), count("plan_code").alias("paying_members"))
    )
    return members.join(prepare_for_skew_join(group_sizes), "group_id").select(
        "user_id", *group_sizes.columns
    )
