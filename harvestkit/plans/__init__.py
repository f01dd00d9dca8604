"""The jobs of the library, one function per report or load step."""
