"""Errors raised while validating or running a job."""

from __future__ import annotations


class StepError(ValueError):
    """A job step or target is invalid; the message names the step and argument."""

    def __init__(self, step: str, argument: str, problem: str):
        self.step = step
        self.argument = argument
        super().__init__(f"step {step!r}, argument {argument!r}: {problem}")
