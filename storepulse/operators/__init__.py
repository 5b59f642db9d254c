"""Table-level operators, one module per family. All are lazy DataFrame -> DataFrame functions."""
