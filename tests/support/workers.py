"""Run tests in parallel worker processes, each with its own Spark session.

On small tables, test time is dominated by Spark query planning, which uses only one core. Each
worker reruns the same pytest command on its shard of the tests and sends its reports through a
pipe to the main process, which displays them.
"""

import os
import subprocess
import sys
from multiprocessing.connection import Connection, Pipe, wait

import pytest


class Worker:
    """Pytest plugin for a worker process started with `--share NUMBER/COUNT/PIPE`."""

    def __init__(self, config: pytest.Config, share: str):
        self._config = config
        self._number, self._count, pipe_fd = map(int, share.split("/"))
        os.set_inheritable(pipe_fd, False)
        self._reports = Connection(pipe_fd, readable=False)

    @pytest.hookimpl(trylast=True)
    def pytest_collection_modifyitems(self, items: list) -> None:
        items[:] = items[self._number :: self._count]

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        config = self._config
        self._reports.send(
            config.hook.pytest_report_to_serializable(config=config, report=report)
        )


def run_in_workers(session: pytest.Session, num_workers: int) -> None:
    config = session.config
    workers = dict(_start(config, index, num_workers) for index in range(num_workers))
    try:
        while workers and not session.shouldfail:
            for receiver in wait(workers):
                try:
                    data = receiver.recv()
                except EOFError:
                    if workers.pop(receiver).wait() not in (
                        0,
                        pytest.ExitCode.TESTS_FAILED,
                    ):
                        raise session.Failed("a test process ended early") from None
                else:
                    report = config.hook.pytest_report_from_serializable(
                        config=config, data=data
                    )
                    config.hook.pytest_runtest_logreport(report=report)
    finally:
        for worker in workers.values():
            worker.terminate()
    if session.shouldfail:
        raise session.Failed(session.shouldfail)


def _start(
    config: pytest.Config, index: int, num_workers: int
) -> tuple[Connection, subprocess.Popen]:
    receiver, sender = Pipe(duplex=False)
    invocation = config.invocation_params
    command = [
        sys.executable,
        "-m",
        "pytest",
        *invocation.args,
        "-p",
        "no:cacheprovider",
    ]
    command.append(f"--share={index}/{num_workers}/{sender.fileno()}")
    if config.option.basetemp:
        command.append(f"--basetemp={config.option.basetemp}-{index}")
    with sender:
        devnull = subprocess.DEVNULL
        worker = subprocess.Popen(
            command, cwd=invocation.dir, stdout=devnull, pass_fds=[sender.fileno()]
        )
    return receiver, worker
