"""Column expressions: marker cleanup, names, timestamps, flags and time parsing."""
