"""The crop and menu analyses: reports and jobs composed from the operators."""
