"""Structured Streaming jobs that update results incrementally as rows arrive.

Row precedence depends on `row_order` rather than arrival time, and corrections can arrive years late. The jobs
therefore use no watermarks, and their results are independent of batch boundaries, arrival order and restarts.
"""
