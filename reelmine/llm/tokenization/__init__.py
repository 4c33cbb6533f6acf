"""SentencePiece encoding and decoding, using a Viterbi search vectorized across words."""
