"""DataFrame operators for the weekly report. None of them takes a file path."""
