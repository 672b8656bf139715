"""The planning jobs, composed from sources, operators, models and sinks."""
