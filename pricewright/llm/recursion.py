"""A trampoline for traversing arbitrarily deep trees without hitting Python's recursion limit."""

from collections.abc import Generator
from typing import Any

type Recursion[T] = Generator[Recursion, Any, T]


def run_trampoline[T](generator: Recursion[T]) -> T:
    """Run a generator that yields its recursive calls, sending each result back to its caller."""
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result
