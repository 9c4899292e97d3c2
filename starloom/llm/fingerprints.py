"""Order MinHash signatures (Marçais, DeBlasio, Pandey and Kingsford, Bioinformatics 2019).

Standard MinHash treats a text as a set. Order MinHash numbers each occurrence of a k-mer to capture
repetition, and each slot hashes a few minimal k-mers in text order to capture reordering. The
fraction of matching slots therefore decreases as the edit distance grows.

The k-mers are hashed once onto a hash ring. Each slot reads the ring from its own starting point,
which gives a uniformly random permutation for the cost of a binary search instead of a pass over
the text. If a text has fewer k-mers than slots, the slots are correlated but individually unbiased.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.errors import ConfigurationError
from starloom.llm.columns import bind, count_below

# Matches words, or single characters from the CJK blocks up, where words are not space-delimited.
WORD_PATTERN = r"[^\s\x{2E80}-\x{10FFFF}]+|\S"
CHARACTER_PATTERN = r"(?s)."

# Each k-mer is packed into a long: its hash in the high 32 bits, its position in the low 32 bits.
_HALF_BITS = 32
_LOW_MASK = 2**_HALF_BITS - 1


def order_minhash(
    text: Column,
    slots: int = 64,
    kmer_length: int = 2,
    tuple_length: int = 2,
    token: str = WORD_PATTERN,
) -> Column:
    """Compute the Order MinHash signature of the full text as an array of `slots` integers.

    A k-mer is `kmer_length` consecutive matches of the regex `token`; a shorter text forms a single
    k-mer. Null, empty and blank texts all have the same signature.
    """
    if min(slots, kmer_length, tuple_length) < 1:
        raise ConfigurationError("slots, kmer_length and tuple_length must be positive")
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(token), 0)
    kmers = F.sort_array(
        bind(tokens, lambda bound_tokens: _kmers(bound_tokens, kmer_length))
    )
    ring = F.sort_array(bind(kmers, _number_occurrences))
    starts = F.lit(
        [(slot * 2**_HALF_BITS // slots << _HALF_BITS) - 2**63 for slot in range(slots)]
    )
    return bind(
        ring,
        lambda bound_ring: F.transform(
            starts, lambda start: _tuple_hash(bound_ring, start, tuple_length)
        ),
    )


def signature_similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of slots that match between two signatures, from 0 to 1."""
    slot_matches = F.zip_with(signature, other, lambda left, right: left == right)
    return F.size(F.array_remove(slot_matches, False)) / F.size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string with eight digits per slot."""
    digits = F.transform(
        signature, lambda slot: F.hex(slot.cast("long").bitwiseAND(_LOW_MASK))
    )
    return F.lower(
        F.array_join(F.transform(digits, lambda slot: F.lpad(slot, 8, "0")), "")
    )


def _kmers(tokens: Column, length: int) -> Column:
    def encode_kmer(position: Column) -> Column:
        kmer_tokens = [F.get(tokens, position + offset) for offset in range(length)]
        return (
            F.xxhash64(*kmer_tokens)
            .bitwiseAND(~_LOW_MASK)
            .bitwiseOR(position.cast("long"))
        )

    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(tokens) - length, F.lit(0))), encode_kmer
    )


def _number_occurrences(kmers: Column) -> Column:
    """Rehash each repeat in a sorted k-mer array with its occurrence number."""

    def rehash_duplicate(kmer: Column, index: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(~_LOW_MASK)
        occurrence = index - count_below(kmers, kmer_hash)
        rehashed = (
            F.xxhash64(kmer_hash, occurrence)
            .bitwiseAND(~_LOW_MASK)
            .bitwiseOR(kmer.bitwiseAND(_LOW_MASK))
        )
        return F.when(F.get(kmers, index - 1) >= kmer_hash, rehashed).otherwise(kmer)

    return F.transform(kmers, rehash_duplicate)


def _tuple_hash(ring: Column, start: Column, length: int) -> Column:
    """Hash the `length` k-mers that follow `start` on the ring, in text order."""

    def swap_hash_and_position(kmer: Column) -> Column:
        return F.shiftleft(kmer, _HALF_BITS).bitwiseOR(
            F.shiftrightunsigned(kmer, _HALF_BITS)
        )

    min_kmers = bind(
        count_below(ring, start),
        lambda first: F.array(
            *(ring[(first + offset) % F.size(ring)] for offset in range(length))
        ),
    )
    ordered_kmers = F.sort_array(F.transform(min_kmers, swap_hash_and_position))
    return F.hash(F.transform(ordered_kmers, lambda kmer: kmer.bitwiseAND(_LOW_MASK)))
