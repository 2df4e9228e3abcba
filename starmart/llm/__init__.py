"""Training-data operators over tables of documents and conversations."""
