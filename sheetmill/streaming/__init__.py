"""Restartable streaming jobs that incrementally update tables and workbooks as files arrive."""
