"""Generic DataFrame operators used by the study's pipelines."""
