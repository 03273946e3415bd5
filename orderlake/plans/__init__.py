"""Jobs composed from the operators, over tables or over files."""
