"""Distributed matrices in two representations.

* Sparse: a DataFrame of ``row_index``, ``col_index`` and ``cell_value``. Missing cells are zero.
* Dense: a :class:`~tillworks.matrices.dense.DenseMatrix` of ``row_index`` and ``cells``. Missing
  rows are zero.
"""
