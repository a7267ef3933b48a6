"""Generic distributed operators, independent of the user and video domain."""
