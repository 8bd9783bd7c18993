"""Batch jobs that write their results to a folder and can be safely rerun or resumed."""
