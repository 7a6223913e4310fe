"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run `actions` concurrently to make use of otherwise idle cores.

    Waits for all actions, then returns their results or raises the first exception, in argument
    order. The actions inherit the caller's job group and are cancelled with it.
    """

    def run_in_session(action: Callable[[], object]) -> object:
        # Connectors read their configuration from the thread's active session.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
    return [future.result() for future in futures]
