"""Structured Streaming jobs that keep stored tables up to date.

None of them sets a watermark. Late-arriving logs must still be processed, because one dropped
transfer would leave two balances permanently wrong.
"""
