"""Streaming jobs that process files as they arrive in a directory and resume from a checkpoint on restart.

None of them uses a watermark, because late rows must still be stored or counted.
"""
