"""Structured Streaming jobs that process files as they are added to an input table.

Each job processes all available data and returns its stored result. Rerunning with the same
``output_dir`` resumes from the checkpoint, even after a crash. With ``follow``, the job keeps
waiting for new files instead of returning.
"""
