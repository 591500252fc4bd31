"""Structured Streaming jobs that keep tables current as the feeds arrive.

Each job reads a folder of feed files as a stream (files are taken in
arrival order), keeps its progress in a checkpoint folder and writes through
an idempotent sink, so a stop and restart, or a retried micro-batch, never
counts a row twice.
"""

from tillcast.streaming.answers import run_answer_stream
from tillcast.streaming.daily_sales import run_daily_sales_stream
from tillcast.streaming.feature_documents import run_feature_document_stream
from tillcast.streaming.requests import run_request_status_stream

__all__ = ["run_answer_stream", "run_daily_sales_stream", "run_feature_document_stream", "run_request_status_stream"]
