"""SparkSession builder and the package's default Spark configuration."""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lets Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Saves about 0.1 s per Python stage. Local mode only: cluster manager paths can exceed the socket path length limit.
LOCAL_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    defaults = DEFAULTS | (
        LOCAL_DEFAULTS if master and master.startswith("local[") else {}
    )
    builder = SparkSession.builder.appName("tallygrad").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
