"""Iterative algorithms on the transfer and delegation graphs.

Every loop runs to convergence, regardless of chain length. State is staged in shared storage
between iterations, so losing an executor requires recomputing at most one iteration.
"""
