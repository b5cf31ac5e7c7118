"""DataFrame -> DataFrame operators over observation tables."""
