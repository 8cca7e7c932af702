"""The study's pipelines, composed from the operators, and their reference SQL."""
