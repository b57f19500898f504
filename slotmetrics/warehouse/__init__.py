"""Operations that modify warehouse tables. Each can be interrupted at any point and safely rerun."""
