"""The cleaned staging layer that all reports read. Cleaning never modifies the raw tables."""
