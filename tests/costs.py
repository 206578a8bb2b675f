"""Helpers for collecting Spark job metrics, and a clustered graph to benchmark on."""

import uuid
from itertools import combinations, pairwise

N_MEMBERS = 400
# Edge list of 20 cliques with 20 vertices each, connected by a path through the first vertex of each clique.
TEAMS = [
    *(
        edge
        for start in range(0, N_MEMBERS, 20)
        for edge in combinations(range(start, start + 20), 2)
    ),
    *pairwise(range(0, N_MEMBERS, 20)),
]


def run_with_stage_metric(
    spark, job, metric: str = "shuffleWriteRecords", agg_func=sum
):
    """Run `job` and return its result as an Arrow table, along with `metric` aggregated over all stages."""
    result, attempts = _run_with_stages(spark, job)
    return result, agg_func(getattr(attempt, metric)() for attempt in attempts)


def run_with_shuffle_bytes(spark, job):
    """Run `job` and return its result as an Arrow table, along with the shuffle bytes written by each task."""
    result, attempts = _run_with_stages(spark, job)
    store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = (
        store.taskList(attempt.stageId(), attempt.attemptId(), attempt.numTasks())
        for attempt in attempts
    )
    tasks = (
        task_list.apply(i) for task_list in task_lists for i in range(task_list.size())
    )
    return result, [
        task.taskMetrics().get().shuffleWriteMetrics().bytesWritten() for task in tasks
    ]


def _run_with_stages(spark, job):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    result = job().toArrow()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids))
